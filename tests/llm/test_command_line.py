from gridtide.llm.__main__ import main
from gridtide.llm.token_store import read_token_store
from tests.builders import collect_tuples
from tests.llm.corpora import documents
from tests.llm.test_tokens import BYTE, encode_with_reference


def test_deduplicates_packs_and_stores_incremental_batch(spark, tmp_path):
    def run_cli(command):
        main(command.replace("@", f"{tmp_path}/").split(), spark)

    for name, rows in {
        "first": [(1, "old")],
        "second": [(2, "old"), (3, "new text")],
    }.items():
        documents(rows).write.parquet(f"{tmp_path}/{name}")
        run_cli(f"drop-copies @{name} @{name}-kept --index @index")
    run_cli(f"pack @second-kept @packed --tokenizer {BYTE} --end-id 9")
    run_cli(f"store-tokens @second-kept @tokens --tokenizer {BYTE} --end-id 9")

    token_ids = [*encode_with_reference(BYTE, "new text"), 9]
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/packed"), "doc_ids", "lengths"
    ) == [([3], [3])]
    assert collect_tuples(read_token_store(spark, f"{tmp_path}/tokens")) == [
        (3, 0, 3, token_ids)
    ]
