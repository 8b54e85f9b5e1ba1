import random

import pytest

DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint, size bigint, copies int, score string"


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: copies, near copies, shared passages, white space, NULL, empty and long ones."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(1, 7))) for _ in range(400)] + ["É", "é", "Zürich", "#", "12"]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    base, passage = prose(220), prose(40)
    near = base.split(" ")
    out = [None, "", " \t\n", "one", "One", "a b c d", "A b  c d", base, base, "\n".join([passage] * 3), prose(9000)]
    for _ in range(25):
        edited = near.copy()
        for _ in range(rng.randint(1, 9)):
            edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
        out.append(" ".join(edited))
    out += [prose(rng.randint(0, 80)) + "\n" + passage + " " + prose(rng.randint(0, 80)) for _ in range(20)]
    out += [prose(n) for n in range(1, 13)] + [" ".join(near[:n]) for n in (4, 5, 6, 180, 200)]
    return out


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with extra columns named like those that the operators add."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, 0, -1, -1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DDL).repartition(5)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DDL)
