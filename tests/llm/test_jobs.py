"""Check corpus jobs on the sample tables against SQL or Python references, or held-out labels."""

import zlib
from collections import Counter
from hashlib import sha256
from struct import pack

import pytest
from tokenizers import Tokenizer

from settlebook.llm import jobs
from settlebook.llm.common.vocabulary import tokenizer_file
from settlebook.llm.sql import build_job_sql
from tests.llm import plain_alignment, support
from tests.llm.support import library_encoding, collect_row_counts


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    rows = support.read_rows(sample_dir, "documents")
    return dict(sorted((row["doc_id"], row["text"] or "") for row in rows))


def digest(data: bytes) -> str:
    return sha256(data).hexdigest()


def pack_token_ids(token_ids: list[int]) -> bytes:
    return pack(f"<{len(token_ids)}I", *token_ids)


@pytest.mark.parametrize(
    "name",
    [
        "benchmark_contamination",
        "archive_pages",
        "nearest_embeddings",
        "strongest_collocations",
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, name):
    expected = support.run_sql(sample_dir, build_job_sql(name))
    assert (
        expected
        and collect_row_counts(getattr(jobs, name)(spark, sample_dir)) == expected
    )


def test_repeated_passages(spark, sample_dir, texts):
    expected = Counter()
    passages = dict(zip(texts, support.passage_spans([*texts.values()], 51)))
    for (doc_id, text), spans in zip(
        texts.items(), support.repeated_spans([*texts.values()], 400)
    ):
        n_bytes = len(text.encode())
        deduped_bytes = support.remove_spans(text, spans)
        deduped_text = deduped_bytes.decode(errors="replace")
        dedup_fields = (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_bytes),
            len(spans),
            digest(deduped_bytes),
            deduped_text,
        )
        n_passage_bytes = sum(end - start for start, end in passages[doc_id])
        expected[(*dedup_fields, n_passage_bytes > 0, n_passage_bytes)] += 1
    assert collect_row_counts(jobs.repeated_passages(spark, sample_dir)) == expected


def test_section_token_counts(spark, sample_dir, texts):
    totals_df = (
        jobs.section_token_counts(spark, sample_dir).groupBy("doc_id").sum("n_tokens")
    )
    encode = library_encoding().encode_ordinary
    assert dict(totals_df.collect()) == {
        doc_id: len(encode(text)) for doc_id, text in texts.items()
    }


def test_document_languages(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in support.read_rows(sample_dir, "documents")
    }
    rows = jobs.document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.95


def test_near_duplicates(spark, sample_dir, texts):
    fingerprints = {
        doc_id: support.plain_fingerprint(text) for doc_id, text in texts.items()
    }
    groups = support.close_groups(fingerprints.values(), 2)
    min_id_by_group = {}
    expected = [
        (doc_id, f"{fp:016x}", min_id_by_group.setdefault(groups[fp], doc_id))
        for doc_id, fp in fingerprints.items()
    ]
    assert collect_row_counts(jobs.near_duplicates(spark, sample_dir)) == Counter(
        expected
    )


def test_encoding_round_trip(spark, sample_dir, texts):
    encoded = {
        doc_id: library_encoding().encode_ordinary(text)
        for doc_id, text in texts.items()
    }
    assert collect_row_counts(jobs.encoding_round_trip(spark, sample_dir)) == Counter(
        (
            doc_id,
            len(token_ids),
            digest(pack_token_ids(token_ids)),
            digest(texts[doc_id].encode()),
        )
        for doc_id, token_ids in encoded.items()
    )


def test_export_token_ids(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(jobs.WORD_TOKENIZER))
    offset = 0
    expected = []
    for doc_id, text in texts.items():
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids + [1]
        expected.append(
            (doc_id, offset, len(token_ids), zlib.crc32(pack_token_ids(token_ids)))
        )
        offset += len(token_ids)
    assert collect_row_counts(jobs.export_token_ids(spark, sample_dir)) == Counter(
        expected
    )


def test_align_tokenizers(spark, sample_dir, texts):
    alignments = plain_alignment.score_alignments(list(texts.items()))
    expected = Counter(
        (*row[:-1], row[-1] and digest(row[-1].encode())) for row in alignments
    )
    assert collect_row_counts(jobs.align_tokenizers(spark, sample_dir)) == expected


def test_judge_urls(spark, sample_dir):
    rows = jobs.judge_urls(spark, sample_dir).collect()
    rule_verdicts = Counter((*row[:4], row.rule and row.verdict) for row in rows)
    assert rule_verdicts == support.run_sql(
        sample_dir, build_job_sql("listed_url_rules")
    )
    assert all(
        row.rule or (row.verdict == "block") == bool(row.mined_rule) for row in rows
    )
