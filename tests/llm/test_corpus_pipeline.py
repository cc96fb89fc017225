"""The whole pipeline on small tables with repeated rows, missing values and nothing at all."""

import hashlib
import os
import tempfile

import corpus_pipeline
from orderlens.llm.storage import shared_folder, table


def _folder(spark, data_root, rows):
    """A data folder with these documents and the labels of a given one."""
    source, folder = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = table(spark, source, "documents")
    spark.createDataFrame(rows(docs), docs.schema).write.parquet(f"{folder}/documents.parquet")
    table(spark, source, "labels").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_copies_go_and_every_kept_document_is_packed_whole(spark, data_root):
    def odd(docs):
        found = docs.limit(150).collect()
        blank = {c: None for c in docs.columns}
        copies = [r.asDict() | {"doc_id": 10_000_000 + i} for i, r in enumerate(found[:5])]
        return [r.asDict() for r in found] + copies + [found[7].asDict(), blank, blank | {"doc_id": 20_000_000}, blank | {"doc_id": 20_000_001, "text": ""}]

    folder = _folder(spark, data_root, odd)
    shared = shared_folder(spark).removeprefix("file:")
    stored = lambda: {name for name in os.listdir(shared) if name.endswith(".parquet")}
    earlier = stored()
    pieces = corpus_pipeline.run(spark, folder).toPandas()
    assert len(stored() - earlier) == 1  # the copy that the result reads
    texts = {r["doc_id"]: r["text"] for r in table(spark, folder, "documents").collect()}
    kept = {i for i in pieces["doc_id"].dropna() if texts[i]}
    digests = [hashlib.sha256(texts[i].encode()).hexdigest() for i in kept]
    assert kept and len(set(digests)) == len(digests) and not kept & {10_000_000 + i for i in range(5)}
    full = pieces.groupby("sequence_id")["length"].sum()
    assert full.max() <= 2048 and (pieces["offset"] + pieces["length"] <= 2048).all()


def test_no_documents_give_no_pieces(spark, data_root):
    folder = _folder(spark, data_root, lambda docs: [])
    assert corpus_pipeline.run(spark, folder).count() == 0
