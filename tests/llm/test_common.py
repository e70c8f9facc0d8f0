import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given
from hypothesis import strategies as st

from dialweave.llm.common.batches import apply_text_udf, iter_text_slices
from dialweave.llm.common.words import WordCache, split_words, word_count
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, words_of

TEXTS = st.lists(st.text("ab é\t\n\x0b\x0c\r\x1c\x85\u00a0"))


@given(TEXTS)
def test_splits_words_only_on_ascii_whitespace(texts):
    assert split_words(pa.array(["x", *texts], pa.string())[1:]).to_pylist() == [
        words_of(text) for text in texts
    ]


@given(TEXTS, st.integers(1, 9))
def test_slices_cover_every_text_once(texts, size):
    assert [
        text
        for text_slice in iter_text_slices(pa.array(texts, pa.string()), size)
        for text in texts[text_slice]
    ] == texts


@given(st.lists(st.sets(st.text("abc", max_size=3))), st.sampled_from([0, 100, 10_000]))
def test_word_cache_matches_uncached_results_at_any_capacity(batches, capacity):
    cache = WordCache(pc.utf8_reverse, capacity)
    for words in map(list, batches):
        assert cache(pa.array(words, pa.string())).to_pylist() == [
            word[::-1] for word in words
        ]


def test_word_cache_computes_each_word_once():
    computed = []
    cache = WordCache(lambda words: computed.extend(words.to_pylist()) or words)
    for words in (["a", "b"], ["c", "a"], ["b", "c"]):
        cache(pa.array(words))
    assert computed == ["a", "b", "c"]


def test_spark_word_count_matches_reference(spark):
    rows = (
        make_documents_df(spark, EDGE_CASE_DOCUMENTS)
        .select("text", word_count("text"))
        .collect()
    )
    assert all(count == len(words_of(text)) for text, count in rows)


def test_text_udf_receives_valid_text_for_nulls_and_invalid_utf8(spark):
    # The invalid UTF-8 bytes are synthetic test data.
    docs_df = spark.createDataFrame([(b"a\xffb",), (None,)], "raw binary").selectExpr(
        "cast(raw as string) as text"
    )
    result_df = docs_df.select(
        apply_text_udf(
            docs_df, "text", lambda texts: pa.array(texts.to_pylist()), "string"
        )
    )
    assert sorted(text for (text,) in result_df.collect()) == ["", "a\ufffdb"]
