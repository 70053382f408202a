"""Tests for the built-in jobs and the corpus pipeline, on stored datasets and empty tables."""

import hashlib
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rowrelay.llm import jobs
from rowrelay.llm.token_files import read_tokens
from rowrelay.scratch import Scratch
from tests.llm import brute_force
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    FULL_DOCUMENT_SCHEMA,
    conflicting_columns_preserved,
    make_documents_df,
    replace_words,
    generate_text,
)
from tests.support import rows, write_parquet_file

JOBS = [
    corpus_pipeline.run,
    jobs.near_duplicate_report,
    jobs.language_report,
    jobs.training_mix,
    jobs.repeated_passage_report,
    jobs.quality_report,
    jobs.token_file_report,
    jobs.byte_pair_report,
]


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def run_all(spark, data_dir) -> dict:
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(JOBS, pool.map(lambda job: rows(job(spark, str(data_dir))), JOBS))
        )


@pytest.fixture(scope="module")
def results(spark, data_root) -> dict:
    return run_all(spark, data_root / "sf0.001")


@pytest.fixture(scope="module")
def table(data_root) -> dict[str, list]:
    return (
        pq.read_table(data_root / "sf0.001" / "documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )


@pytest.fixture(scope="module")
def docs(table) -> list[tuple]:
    return list(zip(table["doc_id"], table["text"]))


def test_near_duplicate_report(results, docs):
    assert results[jobs.near_duplicate_report] == brute_force.near_duplicate_groups(
        docs, 3, 85
    )


def test_language_report(results, table):
    _, held_out, predicted, _ = zip(*results[jobs.language_report])
    assert list(held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in table["doc_id"]
    ]
    assert np.equal(predicted, table["lang"])[list(held_out)].mean() >= 0.97


def test_training_mix_matches_domain_weights(results, docs):
    mix = results[jobs.training_mix]
    total_words = sum(len(brute_force.split_words(text)) for _, text in docs)
    assert sum(row[4] for row in mix) >= total_words
    assert set(Counter(row[0] for row in mix).values()) == {1, 2}
    for domain, weight in jobs.DOMAIN_WEIGHTS.items():
        share = sum(row[4] for row in mix if row[1] == domain) / sum(
            row[4] for row in mix
        )
        assert share == pytest.approx(weight, abs=0.12)


def test_repeated_passage_report(results, docs):
    assert results[jobs.repeated_passage_report] == [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            docs, brute_force.repeats(docs, 100).values()
        )
    ]


def test_quality_report(results, docs, data_root):
    report = results[jobs.quality_report]
    assert [row[:7] for row in report] == [
        (i, *brute_force.quality_counts(t)) for i, t in docs
    ]
    labels = pq.read_table(data_root / "sf0.001" / "labels.parquet").to_pydict()
    quality_by_id = dict(zip(labels["doc_id"], labels["quality"]))
    eval_rows = [row for row in report if row[0] in quality_by_id and not row[6]]
    assert np.mean([row[7] == quality_by_id[row[0]] for row in eval_rows]) > 0.9


def test_token_file_report(results, docs):
    tokenizer = Tokenizer.from_file(jobs.get_tokenizer_path(jobs.WORD_TOKENIZER_FILE))
    start = 0
    for (doc_id, text), row in zip(docs, results[jobs.token_file_report], strict=True):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        assert row == (doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_byte_pair_report(results, docs):
    encoding = brute_force.load_tiktoken_encoding(
        jobs.get_tokenizer_path(jobs.BYTE_RANKS_FILE)
    )
    for (doc_id, text), row in zip(docs, results[jobs.byte_pair_report], strict=True):
        ids = [b"%d" % token for token in encoding.encode_ordinary(text)]
        assert row == (doc_id, len(ids), sha256(b" ".join(ids)), sha256(text.encode()))


def test_pipeline_output_is_deduplicated_and_decodable(results, docs):
    canonical_ids = {row[2] for row in brute_force.near_duplicate_groups(docs, 5, 80)}
    output = results[corpus_pipeline.run]
    assert (
        len(docs) / 2 < len(output) == len({row[0] for row in output} & canonical_ids)
    )
    assert all(row[-1] for row in output)


def test_empty_tables_give_empty_results(spark, tmp_path):
    write_parquet_file(tmp_path / "documents.parquet", [], FULL_DOCUMENT_SCHEMA)
    write_parquet_file(
        tmp_path / "labels.parquet", [], "doc_id long, quality int, toxic int"
    )
    assert run_all(spark, tmp_path) == dict.fromkeys(JOBS, [])


def test_each_stage_processes_previous_stage_output(spark):
    passage = generate_text(100, 60)
    base = generate_text(101, 300)
    texts = {n: generate_text(n, 100) for n in range(40)}
    texts |= {
        40: f"{passage}!",
        41: f"{generate_text(41, 90)}:{passage}",
        42: base,
        43: replace_words(base, 9),
    }
    texts |= {44: None, 45: "", 46: "1234 5678", None: generate_text(102, 100)}
    data = [
        (n, text, None if n == 3 else "en", None, None) for n, text in texts.items()
    ]
    docs_df = make_documents_df(spark, [*data, data[0]], FULL_DOCUMENT_SCHEMA)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = Scratch(spark).keep(stage(spark, docs_df, ""))
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        stage_outputs.append(rows(docs_df.select("doc_id", "text")))
    assert [len(output) for output in stage_outputs[:3]] == [46, 44, 44]
    assert texts.keys() - dict(stage_outputs[1]).keys() == {43, 44, 45, 46}
    assert set(stage_outputs[2]) - set(stage_outputs[1]) == {
        (41, f"{generate_text(41, 90)}:")
    }
    assert set(stage_outputs[3]) < set(stage_outputs[2]) and len(stage_outputs[3]) > 30
    tokenized = corpus_pipeline.tokenize(spark, docs_df, "").collect()
    assert len(tokenized) == len(stage_outputs[3]) and conflicting_columns_preserved(
        tokenized
    )


def test_readme_example_runs(spark, tmp_path):
    readme = (Path(__file__).parents[2] / "README.md").read_text("utf-8")
    (example,) = re.findall(r"```py\n(.*?)```", readme, re.DOTALL)
    write_parquet_file(
        tmp_path / "documents.parquet", [(1, "Hello"), (2, "hello")], DOCUMENT_SCHEMA
    )
    tokenizer_json = jobs.get_tokenizer_path("byte_bpe_50k.json")
    exec(example, {"spark": spark, "root": tmp_path, "tokenizer_json": tokenizer_json})
    assert rows(read_tokens(spark, f"{tmp_path}/tokens")) == [(1, 0, 2, [15496, 2])]
