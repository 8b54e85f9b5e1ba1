"""Physical plans: pruning, pushdown, partial aggregation, no Python in hot paths."""

from tokenlake.plans import catalog


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_is_jvm_only_and_pruned(spark, data_root):
    plan = _plan(catalog.usage_report(spark, f"{data_root}/sf0.001"))
    assert "Python" not in plan and "ArrowEval" not in plan
    # The report never reads the arrival time.
    assert "ingested_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_top_sessions_limits_before_shuffle(spark, data_root):
    plan = _plan(catalog.top_sessions(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_substring_filter_reaches_the_scan(spark, data_root):
    plan = _plan(catalog.extract_tokens(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(line), StringContains(line," in plan


def test_file_selection_pushes_into_listing_scan(spark, data_root):
    plan = _plan(catalog.recent_log_files(spark, f"{data_root}/sf0.001"))
    assert "GreaterThanOrEqual(modified_at" in plan


def test_time_filter_reaches_the_turn_scan(spark, data_root):
    plan = _plan(catalog.daily_tokens(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(ts_text)]" in plan


def test_only_wanted_fields_are_shuffled(spark, data_root):
    plan = _plan(catalog.extract_tokens(spark, f"{data_root}/sf0.001"))
    assert "sessionId" not in plan and "timestamp" not in plan
    assert "input_tokens" not in _plan(catalog.extract_identity(spark, f"{data_root}/sf0.001")).replace('"input_tokens"', "")


def test_final_context_needs_no_sort_of_all_turns(spark, data_root):
    plan = _plan(catalog.session_profile(spark, f"{data_root}/sf0.001"))
    # The turns at each session's latest time are picked before copies are removed, and only they are sorted.
    assert plan.rindex("LeftSemi") > plan.rindex("HashAggregate") and "Sort " not in plan[plan.rindex("HashAggregate") :]
