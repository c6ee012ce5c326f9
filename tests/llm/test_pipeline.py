"""The whole pipeline over small tables. All documents are made up."""

import os
import random

import corpus_pipeline as P
import numpy as np
import pytest

from tallyworks.llm.packing import encoding

pytestmark = pytest.mark.skipif(not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")), reason="TOKENIZER_DIR has no vocabulary")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, doc_key string"


def sentence(k, n=30):
    rng = random.Random(k)
    return " ".join(f"word{rng.randrange(10_000)}" for _ in range(n))


def ids_of(rows):
    return sorted(-1 if r.doc_id is None else r.doc_id for r in rows)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("corpus"))
    item = sentence(10**6)
    docs = [(k, f"Subscribe now\n{sentence(k)}") for k in range(100)]
    docs += [(200 + k, f"{sentence(300 + k)} vileword nastyword {sentence(400 + k)}") for k in range(60)]
    docs += [(500, sentence(1, 60)), (501, sentence(1, 60)), (501, sentence(1, 60)), (502, sentence(1, 60) + " more")]
    docs += [(600, f"{sentence(77)} {item} {sentence(78)}"), (700, None), (701, ""), (None, sentence(88, 40)), (702, sentence(89, 6000))]
    rows = [(i, t, "en", "site", len(t or ""), "clash") for i, t in docs]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([(i, int(200 <= i < 300)) for i, _ in docs if i is not None and i < 300], "doc_id long, toxic int").write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, sentence(5).split()[0])], "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    return out


def test_each_stage_takes_out_what_it_is_for(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, step in P.STAGES[:-1]:
        docs = P.stage(spark, step(spark, docs, folder), "pipeline-test")
        assert docs.columns == columns
        kept[name] = docs.collect()
    ids = {name: ids_of(rows) for name, rows in kept.items()}
    clean = [-1, *range(100), 500, 501, 501, 502, 600, 700, 701, 702]
    assert ids["toxicity"] == clean
    assert ids["line dedup"] == clean
    assert not any("Subscribe" in (r.text or "") for r in kept["line dedup"])
    assert all(r.n_chars == len(r.text) for r in kept["line dedup"] if r.text is not None)
    assert ids["near duplicates"] == [i for i in clean if i not in (501, 502)]
    assert ids["decontamination"] == [i for i in clean if i not in (501, 502, 600)]
    packed = P.run(spark, folder).collect()
    assert set(ids_of(packed)) == set(ids["decontamination"])
    vocabulary = encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for row in kept["decontamination"]:
        pieces = sorted((r.start, r.ids) for r in packed if r.doc_id == row.doc_id)
        found = np.frombuffer(b"".join(ids for _, ids in pieces), "<u4").tolist()
        assert vocabulary.decode(found[:-1]) == (row.text or "")


def test_no_documents(spark, folder, tmp_path):
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert P.run(spark, str(tmp_path)).count() == 0
