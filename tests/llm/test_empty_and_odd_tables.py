"""Every corpus operator and the corpus pipeline on empty tables, and the pipeline on odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from deskrecon.llm import (
    chat_format, collocations, corpus, decontamination, html_extraction, language_model, license_scan, line_dedup, periodic_runs,
    quality, simhash, source_mixing, vector_search,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn int, role string, text string",
}
JOBS = {
    "extraction": html_extraction.extracted_pages,
    "quality": quality.scored_documents,
    "repeated passages": line_dedup.deduplicated_lines,
    "licenses": license_scan.licensed_documents,
    "mixing": source_mixing.mixed_sources,
    "neighbours": vector_search.nearest_embeddings,
    "language model": language_model.scored_documents,
    "chats": lambda spark, root: chat_format.conversation_digests(corpus.read(spark, root, "conversations")),
    "near duplicates": simhash.near_duplicate_documents,
    "benchmark": decontamination.benchmark_leaks,
    "collocations": collocations.document_collocations,
    "periodic runs": lambda spark, root: periodic_runs.run_digests(corpus.read(spark, root, "documents")),
    "pipeline": corpus_pipeline.run,
}


def _write(spark, folder, rows):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory):
    return _write(spark, tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_give_empty_results(spark, empty_root, job):
    assert JOBS[job](spark, empty_root).collect() == []


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    """Texts made up for the test: clean prose, junk, exact and near copies, a benchmark leak and odd rows."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(rng.randint(2, 9))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n)).capitalize() + "."
    clean = ["\n".join(prose(rng.randint(60, 90)) for _ in range(3)) for _ in range(60)]
    junk = [" ".join(rng.choice(["$$$", "CLICK", "!!!", "0x9f", ">>>", "WIN"]) for _ in range(150)) for _ in range(60)]
    item = prose(40)
    near = clean[0].replace(clean[0].split()[20], "changed", 1)
    texts = [*clean, *junk, clean[1], near, f"{prose(80)}\n{item}\n{prose(80)}", None, "", " \n\t"]
    rows = {
        "documents": [(i, t, "en", "a" if t else None, len(t or "")) for i, t in enumerate(texts)],
        "labels": [(i, int(i < 60), 0) for i in range(120)],
        "benchmark": [(0, item), (1, None), (2, "")],
    }
    out = corpus_pipeline.run(spark, _write(spark, tmp_path, rows)).collect()
    kept = {r.doc_id for r in out if r.text and r.text.strip()}
    assert not kept & set(range(60, 120)), "junk stays"
    assert 122 not in kept, "a benchmark item stays"
    assert len(kept & {1, 120}) == 1, "of exact copies one stays"
    # A single source gives one and a half times its words, so the mix leaves no document out.
    assert len(kept & set(range(60))) >= 58
    assert all(len(r.text.split()) <= len(texts[r.doc_id].split()) for r in out if r.text)
