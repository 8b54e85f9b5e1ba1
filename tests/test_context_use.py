"""Clearing the context in time, compared with a turn-by-turn replay; odd log lines of hand-off sheets."""

import json
import random
from datetime import datetime, timedelta, timezone

from tests.helpers import FILES_DDL, LINES_DDL, T0, records_df
from tokenlake.operators.context_use import clear_context_savings, tool_context_growth
from tokenlake.operators.handoffs import session_handoffs
from tokenlake.plans import catalog
from tokenlake.sources.records import canonical_turns


def replay(turns, limit=200_000):
    """Clears, tokens as sent and tokens after clearing, per account; ``turns`` are in order."""
    sessions, sums = {}, {}
    for account, session, context in turns:
        first, previous, removed = sessions.get((account, session), (context, None, 0))
        total = sums.setdefault(account, [0, 0, 0])
        if previous is not None:
            removed = 0 if context < previous else removed
            if context - removed > limit:
                removed = max(0, previous - first)
                total[0] += 1
        total[1] += context
        total[2] += context - removed
        sessions[account, session] = first, context, removed
    return {account: tuple(total) for account, total in sums.items()}


def test_clearing_equals_a_replay_turn_by_turn(spark):
    rng, rows, at = random.Random(5), [], datetime(2026, 11, 1, tzinfo=timezone.utc)
    for i in range(3000):
        at += timedelta(seconds=rng.choice([0, 1, 20, 400]))
        context = rng.choice([None, 0, 150_000, 200_000, 200_001, 300_000, 460_000, 900_000]) if i % 7 == 0 else 190_000 + 300 * (i % 900)
        rows.append({"account_id": f"a{i % 2}", "session_id": rng.choice(["s", "t", None]), "ts_text": at.isoformat(), "input_tokens": context, "seq": i})
    ordered = [(r["account_id"], r["session_id"], r["input_tokens"] or 0) for r in rows]
    rng.shuffle(rows)
    turns = canonical_turns(records_df(spark, rows + [{"account_id": "untimed", "input_tokens": 9}]))
    got = {r[0]: tuple(r)[1:] for r in clear_context_savings(turns).collect()}
    assert got == replay(ordered) and min(clears for clears, *_ in got.values()) > 0


def test_clearing_equals_a_replay_of_whole_tables(spark, data_root):
    for size in ("sf0.001", "odd"):
        turns = catalog._turns(spark, f"{data_root}/{size}").where("ts IS NOT NULL")
        ordered = turns.orderBy("ts", "file_path", "seq", "record_id").select("account_id", "session_id", "context").collect()
        got = {r[0]: tuple(r)[1:] for r in catalog.clear_context_savings(spark, f"{data_root}/{size}").collect()}
        assert got == replay(ordered)


def log(spark, texts):
    files = spark.createDataFrame([(1, "a", "p/s.jsonl", T0), (2, "a", "p/subagents/s.jsonl", T0)], FILES_DDL)
    rows = [(1, n, "a", text) for n, text in enumerate(texts, 1)] + [(2, 1, "a", texts[0])]
    return files, spark.createDataFrame(rows + rows[:2], LINES_DDL)


def test_handoffs_from_odd_lines(spark):
    # The prompts and tool calls are made up for the test.
    prompt = lambda text, **more: json.dumps({"type": "user", "sessionId": "s", "message": {"content": text}} | more)
    use = lambda path, kind="tool_use": {"type": kind, "input": {"path": path}}
    texts = [
        prompt("first", timestamp="2026-11-01T10:00:00Z"),
        prompt("last", timestamp="2026-11-01T10:00:00.5Z"),
        prompt("untimed", timestamp=5),
        prompt("cut off", timestamp="2026-11-02T10:00:00Z")[:-1],
        prompt("two values", timestamp="2026-11-02T10:00:00Z") + "{}",
        prompt("no text as session", sessionId=7),
        prompt([use("b é"), use("a"), use(None), use("B"), use("a"), use("x", "text"), "a"]),
        prompt("half \ud83d", sessionId="t").replace("user", "\\u0075ser").replace("sessionId", "session\\u0049d"),
        "[]",
        "",
        "[" * 100_000,
    ]
    got = {tuple(r) for r in session_handoffs(*log(spark, texts)).collect()}
    assert got == {("a", "s", "last", "B\na\nb é"), ("a", "t", "half ?", "")}


def test_growth_is_shared_among_tools(spark):
    # The replies are made up for the test.
    def reply(request, context, *tools):
        uses = "".join(f'{{"type" : "tool_use","name": "{t}"}},' for t in tools)
        return f'{{"type":"assistant","requestId":"{request}","content":[{uses}],"input_tokens":{context}}}'

    texts = [reply("r1", 10, "read"), reply("r2", 110, "read", "run"), reply("r1", 20, "read"), "{}", reply("r3", 411), reply("r4", 400, "run")]
    got = {r["tool"]: (r["uses"], r["context_growth"]) for r in tool_context_growth(*log(spark, texts)).collect()}
    assert got == {"read": (3, 90 + 150.5), "run": (2, 150.5), "none": (1, 0.0)}
