"""Every query with reference SQL returns exactly what the SQL returns.

Runs on the smallest data set and on the copy with NULLs, repeated rows and
repeated keys.
"""

import pytest

from tests.helpers import duck
from tokenlake.operators import (
    approx,
)
from tokenlake.plans import catalog


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_approx_daily_sessions_within_five_percent(spark, data_dir):
    got = {r["day"]: r["approx_sessions"] for r in catalog.approx_daily_sessions(spark, data_dir).collect()}
    exact = dict(duck(data_dir).sql(approx.APPROX_DAILY_SESSIONS_SQL).fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n
