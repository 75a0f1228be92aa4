"""Every operator returns its whole result for odd documents and for none."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spacetile.llm import bpe, divergence, markov, near_copies, packing, quality, repeats, secret_scan, toxicity

from .conftest import prose, table

RANKS = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def _labels(spark):
    return spark.createDataFrame([(5, 1, 0), (8, 0, 1), (9, 0, None), (4, None, 0), (5, 1, 1)], "doc_id long, quality int, toxic int")


OPERATORS = {
    "quality": lambda s, d: quality.score_quality(d, _labels(s), F.lit(True)),
    "toxicity": lambda s, d: toxicity.score_toxicity(d, _labels(s), F.lit(True)),
    "language": lambda s, d: markov.score_texts(d, F.lit(True)),
    "repeats": lambda s, d: repeats.remove_repeats(d),
    "near copies": lambda s, d: near_copies.near_copies(d),
    "secrets": lambda s, d: secret_scan.find_secrets(d),
    "rules": lambda s, d: divergence.apply_rules(d),
    "bpe": lambda s, d: bpe.encode_texts(d, RANKS),
    "packing": lambda s, d: packing.pack_documents(d, packing.read_tokenizer()),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_documents(spark, odd_documents, no_documents, name):
    found = OPERATORS[name](spark, odd_documents)
    ids = sorted(str(r.doc_id) for r in found.collect())
    assert (set(ids) if name == "packing" else ids) == (set if name == "packing" else sorted)(str(r.doc_id) for r in odd_documents.collect())
    assert OPERATORS[name](spark, no_documents).count() == 0


def test_stages_keep_the_columns_of_documents(spark, odd_documents, no_documents):
    for docs in (odd_documents, no_documents):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, "")
            assert kept.dtypes == docs.dtypes, name
            assert kept.count() <= docs.count()


def test_repeated_rows_stay_once(spark):
    rows = [(1, prose(80, 1)), (1, prose(80, 1)), (1, prose(80, 2)), (2, prose(80, 1)), (None, prose(80, 3)), (None, prose(80, 3))]
    kept = corpus_pipeline.keep_one_of_near_copies(spark, table(spark, rows), "").collect()
    assert sorted((str(r.doc_id), r.text) for r in kept) == sorted((str(i), t) for i, t in [rows[0], rows[2], rows[4]])


def test_stages_tell_rows_with_equal_ids_apart(spark):
    # Made-up credentials and texts. Each row gets what its own text deserves.
    line, good = prose(20, 5), prose(300, 6)
    secret = "x password=hunter2hunter2"
    run = lambda stage, rows: sorted((str(r.doc_id), r.text) for r in stage(spark, table(spark, rows), "").collect())
    assert run(corpus_pipeline.redact_secrets, [(None, secret), (1, "no " * 9 + secret), (1, secret)]) == [("1", "no " * 9 + "x [secret]"), ("1", "x [secret]"), ("None", "x [secret]")]
    assert run(corpus_pipeline.cut_repeated_passages, [(1, line), (2, prose(60, 7)), (2, prose(9, 8) + "\n" + line), (None, line + "\nend")]) == sorted(
        [("1", line), ("2", prose(60, 7)), ("2", prose(9, 8) + "\n"), ("None", "\nend")]
    )
    assert run(corpus_pipeline.keep_good, [(None, "few words"), (None, good), (3, "few words"), (3, good)]) == [("3", good), ("None", good)]
