"""Top-k search and conversations against brute-force versions."""

import math

import pyspark.sql.functions as F

from requestlake.llm import quotations, top_k


def test_top_k_matches_all_scores(spark):
    rows = [(i, [math.sin(i * 7.3 + j) * 3 for j in range(8)]) for i in range(120)]
    rows += [(i, [0.5] * 8) for i in range(120, 160)]  # ties
    rows += [(200, None), (201, [float("nan")] * 8), (202, [None] * 8), (203, [float("inf")] * 8), (7, [0.1] * 8), (None, [1.0] * 8)]
    got = top_k.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 5)
    v = [(i, [math.floor(256 * c) for c in x]) for i, x in rows if i is not None and i < 200]
    want = []
    for q, x in v:
        if q % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in v if i != q)[:5]
            want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_fewer_vectors_than_asked_for(spark):
    two = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in top_k.top_k(two, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 256 * 512)]
    assert top_k.top_k(two.limit(0), F.col("vec_id") == 0).count() == 0


def test_quotes_lead_to_their_messages(spark):
    # Messages made up for the test.
    rows = [
        (1, 10, 1, "a", "Shall we meet on Monday?\nOr any later day."),
        (1, 11, 2, "b", "> Shall we meet on Monday?\nMonday suits me well."),
        (1, 12, 3, "c", ">> Shall we meet on monday\n> Monday suits me well.\nFine with me too."),
        (1, 13, 4, "d", "> nobody wrote this line\nA new matter."),
        (2, 20, 5, "e", "> Shall we meet on Monday?\nAnother list."),
        (1, 14, 6, "a", None), (None, 15, 7, "a", "> Monday suits me well."), (1, None, 8, "a", "no id"),
    ]
    got = quotations.conversations(spark.createDataFrame(rows, "list_id long, message_id long, sent long, role string, text string"))
    tree = {r.message_id: (r.conversation_id, r.depth, r.parent_id, r.text) for r in got.collect()}
    assert tree[11] == (10, 1, 10, "Monday suits me well.") and tree[12] == (10, 2, 11, "Fine with me too.")
    assert tree[13] == (13, 0, None, "A new matter.") and tree[20][:3] == (20, 0, None) and tree[14] == (14, 0, None, "")
    assert len(tree) == 7


def test_equal_turns_are_told_apart_by_what_they_quote(spark):
    # Messages made up for the test.
    rows = [
        (1, 10, 1, "a", "Is the bridge open?"), (1, 20, 2, "a", "Is the ferry running?"),
        (1, 11, 3, "b", "> Is the bridge open?\nYes."), (1, 21, 4, "b", "> Is the ferry running?\nYes."),
        (1, 12, 5, "a", ">> Is the bridge open?\n> Yes.\nThen I drive."), (1, 22, 6, "a", ">> Is the ferry running?\n> Yes.\n?!"),
        (1, 23, 7, "b", ">> Yes.\n> ?!\nIt is."), (1, 30, 8, "a", "橋は開いていますか"), (1, 31, 9, "b", "> 橋は開いていますか\nはい"),
    ]
    got = quotations.parents(spark.createDataFrame(rows, "list_id long, message_id long, sent long, role string, text string"))
    assert dict(map(tuple, got.collect())) == {11: 10, 21: 20, 12: 11, 22: 21, 23: 22, 31: 30}
