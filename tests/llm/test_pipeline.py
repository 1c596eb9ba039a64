from collections import defaultdict

import pytest

import corpus_pipeline
from servicebay.llm.tasks import store
from servicebay.llm.tokens import Vocabulary
from servicebay.sources.tables import read_table
from tests.llm.corpus import (
    replace_random_words,
    reference_token_ids,
    generate_words,
    unpack_token_ids,
    with_clashing_columns,
)
from tests.llm.test_toxicity import make_labelled_text
from tests.support import table

ITEM = " ".join(generate_words(-1, 30))
ORIGINAL = generate_words(-2, 300)
BASE_DOCUMENTS = {doc_id: make_labelled_text(doc_id) for doc_id in range(400)}
NON_TOXIC_IDS = {doc_id for doc_id, (_, toxic) in BASE_DOCUMENTS.items() if not toxic}

# The password is a fake test value.
INJECTED_DOCUMENTS = {
    1000: " ".join(ORIGINAL),
    1001: " ".join(ORIGINAL),
    1002: " ".join(replace_random_words(ORIGINAL, 0, 2)),
    1003: f"Some words before. {ITEM} and after",
    1004: "Log in with password = letmein42 today",
    1005: None,
    1006: "",
    1007: " ".join(f"w{i}" for i in range(50_000)),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [(doc_id, text) for doc_id, (text, _) in BASE_DOCUMENTS.items()]
    rows += [
        *INJECTED_DOCUMENTS.items(),
        (1004, INJECTED_DOCUMENTS[1004]),
        (None, "no id"),
    ]
    docs_df = table(
        spark,
        "doc_id long, text string, n_chars long",
        [(*row, len(row[1] or "")) for row in rows],
    )
    labels_df = table(
        spark,
        "doc_id long, toxic int",
        [(doc_id, toxic) for doc_id, (_, toxic) in BASE_DOCUMENTS.items()],
    )
    with_clashing_columns(docs_df).write.parquet(f"{data_dir}/documents.parquet")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    table(spark, "item_id long, text string", [(0, ITEM)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, folder):
    docs_df = read_table(spark, folder, "documents")
    columns = docs_df.columns
    expected_ids = NON_TOXIC_IDS | INJECTED_DOCUMENTS.keys() | {None}
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [set(), {1001, 1002, None}, {1003}, set()], strict=False
    ):
        docs_df, expected_ids = (
            store(stage(spark, docs_df, folder)),
            expected_ids - removed_ids,
        )
        assert (
            docs_df.columns == columns
            and {row.doc_id for row in docs_df.collect()} == expected_ids
        )

    texts = {row.doc_id: row.text for row in docs_df.collect()}
    assert (
        docs_df.count() == len(texts)
        and docs_df.filter("n_chars != length(text)").isEmpty()
    )
    assert texts[1004] == "Log in with password = [REDACTED] today"
    tokens_by_doc = defaultdict(list)
    for segment in (
        corpus_pipeline.pack(spark, docs_df, folder).orderBy("start").collect()
    ):
        tokens_by_doc[segment.doc_id] += unpack_token_ids(segment.ids)
    assert tokens_by_doc == dict(
        zip(texts, reference_token_ids(Vocabulary.load(1), texts.values()), strict=True)
    )


def test_pipeline_handles_empty_corpus(spark, folder, tmp_path):
    for table_name, num_rows in (("documents", 0), ("labels", 5), ("benchmark", 1)):
        read_table(spark, folder, table_name).limit(num_rows).write.parquet(
            f"{tmp_path}/{table_name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
