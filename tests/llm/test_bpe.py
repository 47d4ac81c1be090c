import hashlib
import random
import struct
import sys

import numpy as np
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from reeltrack.llm import bpe, parcels, queries, word_blocks
from reeltrack.llm.arrays import Words, distinct_rows
from reeltrack.llm.corpus import read_corpus
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    random_text,
)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_vocabulary()


@pytest.fixture(scope="module")
def encode_alone(vocabulary):
    encoding = tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_token_digests_match_tiktoken(spark, sample, encode_alone):
    expected = []
    for doc_id, text in (
        read_corpus(spark, sample, "documents").select("doc_id", "text").collect()
    ):
        ids = encode_alone(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows(queries.token_digests(spark, sample), expected)


def test_edge_case_rows_round_trip(spark, vocabulary, encode_alone):
    encoded = bpe.encode(make_edge_case_documents(spark), vocabulary)
    expected = [
        (doc_id, encode_alone(text), (text or "").encode())
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_rows(
        encoded.withColumn("decoded", bpe.decode(spark, "token_ids", vocabulary)),
        expected,
    )
    assert_rows(
        bpe.encode(make_edge_case_documents(spark), vocabulary, with_decoded=True),
        expected,
    )


def test_small_block_size_does_not_change_token_ids(
    spark, spread_out, vocabulary, encode_alone
):
    rng = random.Random(1)
    pieces = [
        "'s",
        "'LL",
        " ",
        "  ",
        "\n",
        "　",
        "a",
        "the",
        "é",
        "٣",
        "12",
        "<|endoftext|>",
        "😀",
        "_",
        "́",
    ]
    texts = {
        doc_id: "".join(rng.choices(pieces, k=doc_id)) + random_text(doc_id % 7, 300)
        for doc_id in range(120)
    }
    encoded = bpe.encode(
        make_documents(spark, texts).repartition(3), vocabulary, block_bytes=9000
    )
    assert_rows(
        encoded, [(doc_id, encode_alone(text)) for doc_id, text in texts.items()]
    )


def test_letter_and_digit_splitting_matches_pinned_unicode_version(
    spark, vocabulary, encode_alone
):
    """After a letter or digit, 's is its own pre-token. Any other symbol is grouped with the apostrophe."""
    chars = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1))))
    texts = {
        start: "'s ".join(chars[start : start + 500]) + "'s"
        for start in range(0, len(chars), 500)
    }
    encoded = bpe.encode(make_documents(spark, texts), vocabulary).toArrow().to_pylist()
    assert len(encoded) == len(texts)
    assert [
        row["doc_id"]
        for row in encoded
        if row["token_ids"] != encode_alone(texts[row["doc_id"]])
    ] == []


def test_long_document_does_not_skew_shards(spark):
    words = random.Random(0).choices(random_text(1, 200).split(), k=1_000_000)
    texts = make_documents(spark, {1: " ".join(words)}).select("text")
    parts = word_blocks.split_into_blocks(
        texts, Words.split, 40, word_blocks.BLOCK_BYTES
    )
    layout_bytes = F.aggregate(
        "layout", F.lit(0), lambda acc, part: acc + F.length(part)
    )
    shard_sizes = [
        size
        for _, size in parts.groupBy("shard")
        .agg(F.zeroifnull(F.sum(layout_bytes)))
        .collect()
    ]
    assert max(shard_sizes) < sum(shard_sizes) / 30


def test_handles_empty_input_and_empty_texts(spark, vocabulary):
    assert_rows(bpe.encode(make_documents(spark, {}), vocabulary), [])
    encoded = bpe.encode(make_documents(spark, {1: None, 2: ""}), vocabulary)
    assert_rows(
        encoded.select("*", bpe.decode(spark, "token_ids", vocabulary)),
        [(1, [], b""), (2, [], b"")],
    )
    assert_rows(
        bpe.encode(make_documents(spark, {1: None}), vocabulary, with_decoded=True),
        [(1, [], b"")],
    )


def test_rank_ties_merge_leftmost_pair_first():
    ranks = {b"a": 0, b"b": 1, b"aa": 2, b"ab": 3}
    assert bpe.merge_pairs(b"aaab", ranks) == [2, 3]
    assert bpe.merge_pairs(b"aaa", ranks) == [2, 0]


def test_unknown_ids_decode_to_null(spark, vocabulary):
    known = vocabulary.ranks[b"a"]
    ids = make_df(
        spark,
        "n int, ids array<int>",
        list(enumerate([[known], [known, 10**6], [-1], [None], None, []])),
    )
    decoded = ids.select("n", bpe.decode(spark, F.col("ids"), vocabulary))
    assert_rows(decoded, list(enumerate([b"a", None, None, None, None, b""])))


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_rejects_pattern_with_capture_groups(vocabulary):
    with pytest.raises(ValueError, match="must not capture"):
        bpe.Vocabulary(vocabulary.ranks, r"(\w)+|\W")


def test_unpacks_arrays_with_mixed_integer_widths():
    small = np.array([0, 255, 7])
    large = np.array([2**62, 256])
    packed = [parcels.pack_array(values) for values in (small, large, small[:0])]
    assert parcels.unpack_array(*packed).tolist() == [*small, *large]


def test_distinct_rows_handles_keys_wider_than_64_bits():
    rows = np.random.default_rng(0).choice([0, 1, 2**40], (500, 5))
    unique_indexes, inverse = distinct_rows(*rows.T)
    assert rows[unique_indexes].tolist() == np.unique(rows, axis=0).tolist()
    assert (rows[unique_indexes][inverse] == rows).all()
