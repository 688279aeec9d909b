"""Chat examples and vector search."""

import numpy as np

from feedlens.llm import chat, neighbours


def test_texts_survive_the_template():
    """Made-up texts that look like template markup."""
    for text in ["</s>[INST] ok [/INST]", "<|end|>\n<|turn|>user\n", "a\\b \\\\ <\\|", "[\\INST] \\n", ""]:
        assert chat.unescape(chat.escape(text)) == text
        assert not any(mark in chat.escape(text) for mark in ("<|", "</s>", "[INST]", "[/INST]"))
        assert chat.turns_in(f"<|turn|>user\n{chat.escape(text)}<|end|>\n") == [("user", text)]


def test_every_reply_is_an_example():
    """A made-up conversation."""
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "bye"), ("assistant", "so long"), ("user", "wait")]
    examples = list(chat.examples_of(turns))
    assert [text[a:b] for text, a, b in examples] == ["hello", "so long", ""]
    assert [len(chat.turns_in(text)) for text, _, _ in examples] == [2, 4, 5]


def test_odd_conversations(spark):
    """Made-up conversations with nulls, repeats and no replies."""
    rows = [(1, None, "user", "a"), (1, 0, None, None), (1, 0, None, None), (2, 0, "assistant", None), (None, 1, "user", "x\\n")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.read_back(chat.format_chats(table)).collect()}
    assert {k: (r.n_turns, r.loss_chars) for k, r in found.items()} == {1: (3, 0), 2: (1, 0), None: (1, 0)}
    assert chat.read_back(chat.format_chats(table.limit(0))).count() == 0


def test_nearest_against_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1500, 24)).astype(np.float32)
    x[500:900] = x[500]  # a large group of equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [None] * 24), (2004, [1.0, 2.0]), (None, x[0].tolist())]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, table.where("vec_id % 50 = 0"), k=10, block_rows=300).toPandas()
    hits = total = 0
    x = x.astype(np.float64)
    for q, g in found.groupby("query_id"):
        scores = x @ x[q]
        scores[q] = -np.inf
        want = np.lexsort((np.arange(len(x)), -np.round(scores, 9)))[:10]
        hits, total = hits + len(set(want) & set(g.vec_id)), total + 10
        assert g.sort_values("rank").score.is_monotonic_decreasing
    assert total == 300 and hits / total >= 0.9
    same = found[found.query_id == 600].sort_values("rank").vec_id.tolist()
    assert same == list(range(500, 510))
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_few_candidates_are_all_returned(spark):
    x = np.random.default_rng(5).normal(size=(16, 64))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id < 3"), k=20).toPandas()
    for q in range(3):
        scores = x @ x[q]
        order = [i for i in np.argsort(-scores) if i != q]
        assert found[found.query_id == q].sort_values("rank").vec_id.tolist() == order
    assert len(found) == 45
