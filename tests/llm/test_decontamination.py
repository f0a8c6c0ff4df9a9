"""Test the positional index, phrase and proximity search, and the contamination threshold."""

import re
from collections import Counter
from random import Random

import pytest

from settlebook.llm.decontamination import contamination, drop_contaminated
from settlebook.llm.phrase_index import PhraseIndex, split_words
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    collect_row_counts,
    with_conflicting_columns,
)


def tokenize_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def make_benchmark_df(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def matched_words(
    text: str | None, item: str | None, window: int, slop: int
) -> set[tuple]:
    """Return (is_exact, position) for each word covered by a match."""
    words = tokenize_words(text)
    query_words = tokenize_words(item)
    covered = set()
    for offset in range(max(len(query_words) - window + 1, bool(query_words))):
        phrase = query_words[offset : offset + window]
        for start in (
            position for position, word in enumerate(words) if word == phrase[0]
        ):
            remaining = list(phrase)
            for end, word in enumerate(
                words[start : start + len(phrase) + slop], start + 1
            ):
                remaining = remaining[1:] if word == remaining[0] else remaining
                if not remaining:
                    covered |= {
                        (end - start == len(phrase), i) for i in range(start, end)
                    }
                    break
    return covered


def test_splits_words_on_ascii_delimiters_only():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "".join(map(chr, range(200))),
        "A_b@Z[É]",
    ]
    words = split_words([text.encode() for text in texts])
    assert words.counts.tolist() == [len(tokenize_words(text)) for text in texts]
    actual = [term.decode() for term in words.terms.take(words.sequence).to_pylist()]
    assert actual == [word for text in texts for word in tokenize_words(text)]


@pytest.mark.parametrize(("window", "slop"), [(5, 0), (4, 2)])
def test_saved_index_search_matches_full_scan(spark, tmp_path, window, slop):
    rng = Random(window)
    texts = [
        " ".join(rng.choices("aabbcD", k=rng.randrange(40))) for _ in range(120)
    ] + [None]
    items = [
        ", ".join(rng.choices("abcd", k=size)) for size in (0, 1, 2, 3, 4, 5, 6, 9, 20)
    ]
    items += ["a unseen b", None]
    PhraseIndex.build(
        documents(spark, texts), str(tmp_path / "index"), segment_bytes=300
    )
    index = PhraseIndex.load(spark, str(tmp_path / "index"))
    assert index.documents.select("segment").distinct().count() > 10

    matches = index.search(
        make_benchmark_df(spark, items), window, slop, block_bytes=150
    ).collect()
    covered = [
        (r.doc_id, r.item_id, r.exact, i)
        for r in matches
        for i in range(r.start, r.end)
    ]
    assert sorted(covered) == sorted(
        (doc_id, item_id, *word)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for word in matched_words(text, item, window, slop)
    )


def test_flags_contamination_at_five_percent_word_overlap(spark):
    rng = Random(1)
    item_words = [f"q{n}" for n in range(30)]

    def embed_quote(words: list[str], n_filler_words: int) -> str:
        return f"{random_text(rng, n_filler_words)} -- {'; '.join(words).upper()}."

    texts = [
        embed_quote(item_words[:13], 247),
        embed_quote(item_words[:13], 248),
        embed_quote(item_words[:12], 0),
    ]
    texts += [
        " ".join(item_words[12:20]),
        embed_quote(item_words + ["short", "one"], 200_000),
        None,
        "",
        "no id",
    ]
    texts += ["no id", "other"]
    ids = [0, 1, 2, 3, 4, 5, 6, None, None, None]
    benchmark_df = make_benchmark_df(
        spark, [" ".join(item_words)] * 2 + ["Short one", "no id"], [9, 9, 10, None]
    )
    index = PhraseIndex.build(with_conflicting_columns(documents(spark, texts, ids)))
    report = (
        contamination(index, with_conflicting_columns(benchmark_df))
        .drop("key")
        .collect()
    )
    assert Counter(
        (*row[:3], tuple(row.item_ids), row.contaminated) for row in report
    ) == {
        (0, 260, 13, (9,), True): 1,
        (1, 261, 13, (9,), False): 1,
        (2, 12, 0, (), False): 1,
        (3, 8, 0, (), False): 1,
        (4, 200_032, 32, (9, 10), False): 1,
        (5, 0, 0, (), False): 1,
        (6, 0, 0, (), False): 1,
        (None, 2, 2, (), True): 2,
        (None, 1, 0, (), False): 1,
    }


def test_search_handles_many_terms_in_large_segment(spark):
    item = " ".join(f"q{n}" for n in range(20_000))
    index = PhraseIndex.build(documents(spark, ["other " * 200_000 + item]))
    matches_df = index.search(make_benchmark_df(spark, [item])).select("start", "end")
    assert collect_row_counts(matches_df) == {(200_000, 220_000): 1}


def test_load_rejects_incomplete_index(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        PhraseIndex.load(spark, str(tmp_path))


def test_drop_contaminated_preserves_clean_rows(spark):
    docs_df = with_conflicting_columns(
        documents(spark, ["a b", "b a", "b a", None], [1, 1, 1, None])
    )
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, ["a b"]))
    assert clean_df.columns == docs_df.columns
    assert collect_row_counts(clean_df) == {
        (1, "b a", *CONFLICTING_COLUMNS): 2,
        (None, None, *CONFLICTING_COLUMNS): 1,
    }


def test_drop_contaminated_handles_empty_corpus_or_benchmark(spark):
    assert (
        drop_contaminated(documents(spark, ["a"]), make_benchmark_df(spark, [])).count()
        == 1
    )
    assert (
        drop_contaminated(documents(spark, []), make_benchmark_df(spark, ["a"])).count()
        == 0
    )
