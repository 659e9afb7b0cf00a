"""Each stage of the corpus pipeline, on small documents with odd rows; all made up for the test."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, toxicity string"


def _text(rng, words=60):
    return " ".join(rng.choice("bcdfg") + rng.choice("aeiou") + str(rng.randrange(50)) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder in which texts with an invented swear word are labelled toxic."""
    rng, rows = random.Random(4), []
    for i in range(120):
        words = _text(rng).split()
        if i % 3 == 0:
            words[::6] = ["grumblefrox"] * len(words[::6])
        rows.append((i, " ".join(words), "en", f"s{i % 4}" if i % 10 else None, 1, "kept"))
    rows += [rows[1], (1, _text(rng), "en", "s1", 1, "kept"), (200, None, None, None, None, None), (201, "", "en", "s1", 0, "kept"),
             (None, _text(rng), "en", "s2", 1, "kept"), (202, rows[4][1] + " more", "en", "s3", 1, "kept"),
             (203, "password = abcdef123456 " + _text(rng), "en", "s3", 1, "kept")]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(120)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_toxic_documents_go(spark, docs, folder):
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    expected = [tuple(r) for r in docs.collect() if "grumblefrox" not in (r.text or "")]
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(expected, key=repr)


def test_one_of_each_group_stays_and_texts_that_share_an_id(spark, docs, folder):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    rows = kept.collect()
    assert kept.columns == docs.columns
    assert 202 not in {r.doc_id for r in rows} and 4 in {r.doc_id for r in rows}
    assert len([r for r in rows if r.doc_id == 1]) == 2            # two texts under one id, one of them repeated
    assert {r.doc_id for r in rows} == {r.doc_id for r in docs.collect()} - {202}


def test_secrets_are_covered_and_nothing_else(spark, docs, folder):
    done = {r.doc_id: r for r in corpus_pipeline.cover_secrets(spark, docs.where("doc_id >= 100"), folder).collect()}
    before = {r.doc_id: r for r in docs.where("doc_id >= 100").collect()}
    assert "abcdef123456" not in done[203].text and done[203].n_chars == len(done[203].text)
    assert all(done[i].text == before[i].text for i in before if i != 203)


def test_texts_of_the_mix_entered_it(spark, docs, folder):
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    assert mixed.columns == docs.columns
    assert {tuple(r) for r in mixed.collect()} <= {tuple(r) for r in docs.collect()}


def test_the_last_stage_adds_token_ids(spark, docs, folder):
    coded = corpus_pipeline.encode_texts(spark, docs, folder)
    assert coded.count() == docs.count()
    assert coded.where("n_tokens != size(ids)").count() == 0
    assert coded.where("doc_id = 201").first().n_tokens == 0
    for _, step in corpus_pipeline.STAGES:
        assert step(spark, docs.limit(0), folder).count() == 0
