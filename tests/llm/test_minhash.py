import numpy as np
import pytest

from tallywick.llm.minhash import MinHash
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose


def shingles(text):
    words = text.lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}


def compute_similarities(spark, pairs, minhash=MinHash()):
    df = spark.createDataFrame(pairs, "one string, other string")
    similarity = minhash.likeness(
        minhash.fingerprint("one"), minhash.fingerprint("other")
    )
    return np.array([value for (value,) in df.select(similarity).collect()])


@pytest.mark.parametrize(
    "bits, words, tolerance",
    [(4, 1500, 0.12), (4, 24, 0.2), (1, 300, 0.25), (16, 300, 0.12)],
)
def test_jaccard_similarity_estimate_is_unbiased(small, bits, words, tolerance):
    texts = [prose(seed, words).split() for seed in range(81)]
    prefix_lengths = [words * seed // 80 for seed in range(80)]
    pairs = [
        (" ".join(left), " ".join(left[:n] + right[n:]))
        for left, right, n in zip(texts, texts[1:], prefix_lengths)
    ]
    exact_jaccard = [
        len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        for a, b in pairs
    ]
    errors = compute_similarities(small, pairs, MinHash(bits=bits)) - exact_jaccard
    assert np.abs(errors).max() < tolerance and abs(errors.mean()) < 0.02


def test_distinct_single_shingle_texts_have_low_similarity(small):
    assert (
        compute_similarities(small, [(f"a{n}", f"b{n}") for n in range(100)]).max()
        < 0.1
    )


def test_equal_texts_match_regardless_of_case_and_whitespace(small):
    pairs = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        (None, ""),
        ("", " \n"),
        ("A  b\nÉ", "a b é"),
    ]
    assert compute_similarities(small, pairs).tolist() == [1.0] * len(pairs)


def test_long_texts_are_not_truncated(small):
    prefix = prose(1, 50_000)
    assert (
        0.2
        < compute_similarities(
            small, [(f"{prefix} {prose(2, 50_000)}", f"{prefix} {prose(3, 50_000)}")]
        )[0]
        < 0.45
    )


def test_fingerprints_are_packed_and_need_no_python_udf_or_shuffle(small, data_root):
    fingerprint = MinHash().fingerprint("text").alias("fingerprint")
    plan = (
        small.read.parquet(f"{data_root}/sf0.001/documents.parquet")
        .select(fingerprint)
        ._jdf.queryExecution()
    )
    assert not any(
        keyword in plan.executedPlan().toString()
        for keyword in ("Python", "Exchange", "from_json")
    )
    assert (
        len(
            documents(small, [(None, "a")], clashing=True)
            .select(fingerprint)
            .first()
            .fingerprint
        )
        == 16
    )
    assert documents(small, []).select(fingerprint).isEmpty()


@pytest.mark.parametrize(
    "options", [{"bins": 100}, {"bits": 3}, {"bins": 8}, {"shingle_words": 0}]
)
def test_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        MinHash(**options)
