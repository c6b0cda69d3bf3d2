import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from starmart.llm.support.addresses import (
    extract_host,
    extract_registered_domain,
    extract_tld,
)
from starmart.llm.support.arrays import serialize_arrays, deserialize_arrays
from starmart.llm.support.batches import iter_text_chunks
from starmart.llm.support.tables import sample_labels
from starmart.llm.support.text import TextBatch, spaced_words
from tests.llm.corpus import labels
from tests.support import row_multiset, make_df

TEXTS = st.lists(st.none() | st.text("aAbé😀\0 \n\xa0", max_size=12), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    batch = TextBatch.of(pa.array(texts, pa.string()))
    hashes, lengths = spaced_words(batch)
    words = [(text or "").lower().split() for text in texts]
    assert batch.strings() == [text or "" for text in texts]
    assert lengths.tolist() == list(map(len, words))
    all_words = sum(words, [])
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))
    assert hashes.tolist() == [
        spaced_words(TextBatch.of(pa.array([word])))[0][0] for word in all_words
    ]


@given(TEXTS)
@settings(deadline=None)
def test_chunking_does_not_split_texts(texts):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    assert [
        t for chunk in iter_text_chunks([batch], 8) for t in chunk["text"].to_pylist()
    ] == texts


def test_array_serialization_round_trips():
    arrays = [
        np.array([2**64 - 1, 0], np.uint64),
        np.zeros(0, np.int32),
        np.arange(9.0)[::2],
    ]
    for actual, expected in zip(
        deserialize_arrays(pa.scalar(serialize_arrays(*arrays))), arrays, strict=True
    ):
        np.testing.assert_array_equal(actual, expected, strict=True)


def test_extracts_host_domain_and_tld_from_urls(spark):
    urls = [
        "HTTPS://me@News.Example.co.uk.:8080/a?b",
        "example.org/x",
        "crawl7",
        "",
        None,
    ]
    host = extract_host(col("url"))
    parsed_df = make_df(spark, "url string", zip(urls)).select(
        host, extract_registered_domain(host), extract_tld(host)
    )
    assert row_multiset(parsed_df) == {
        ("news.example.co.uk", "example.co.uk", "uk"): 1,
        ("example.org", "example.org", "org"): 1,
        ("crawl7", "crawl7", "crawl7"): 1,
        (None, None, None): 2,
    }


def test_label_sample_is_bounded_and_excludes_invalid_labels(spark):
    docs = spark.range(1000).toDF("doc_id")
    invalid_rows = [(0, 0), (0, 1), (1, None), (2, 7), (None, 1), (5000, 1)]
    assert sample_labels(docs, labels(spark, invalid_rows), 10).isEmpty()
    labels_df = labels(spark, [(doc_id, doc_id % 2) for doc_id in range(1000)] * 2)
    assert sample_labels(docs, labels_df, 10).distinct().count() == 10
