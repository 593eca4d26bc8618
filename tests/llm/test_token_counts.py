import random

from quarry.llm import byte_bpe, token_counts


def test_limits_equal_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", "a", "<|endoftext|>"] + ["word é 12! " * rng.choice([1, 2, 2, 40, 900, 1500]) for _ in range(120)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    lengths = [len(byte_bpe.encoding(byte_bpe.ranks_path()).encode_ordinary(t or "")) for t in texts]
    table = token_counts.limit_table(token_counts.length_histogram(docs.repartition(5), byte_bpe.ranks_path()))
    got = {r.context_limit: r for r in table.collect()}
    assert set(got) == set(lengths)
    for limit, row in got.items():
        assert row.n_docs == lengths.count(limit)
        assert row.docs_over == sum(n > limit for n in lengths)
        assert row.tokens_over == sum(n for n in lengths if n > limit)
        assert row.truncated_tokens == sum(min(n, limit) for n in lengths)
        assert abs(row.share_within - sum(n <= limit for n in lengths) / len(lengths)) < 1e-9
        assert (row.total_docs, row.total_tokens) == (len(lengths), sum(lengths))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.limit_table(token_counts.length_histogram(docs, byte_bpe.ranks_path())).count() == 0
