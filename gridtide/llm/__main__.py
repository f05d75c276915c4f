"""Run one corpus operator on a Parquet table and write its full output."""

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridtide.llm import chat, mixing, packing, quality, queries
from gridtide.llm.exact_dedup import DigestIndex, drop_copies
from gridtide.llm.minhash import MinHash
from gridtide.llm.near_dedup import drop_near_copies
from gridtide.llm.sharding import assign_shards
from gridtide.llm.substring_dedup import MIN_WORDS, remove_repeated_passages
from gridtide.llm.token_counts import count_tokens
from gridtide.llm.token_store import write_token_store
from gridtide.llm.tokenization import Tokenizer
from gridtide.session import build_session

OPTIONS = {
    "--index": {
        "required": True,
        "help": "folder of the digest index, new or from earlier runs",
    },
    "--cache": {
        "required": True,
        "help": "folder of the count cache, new or from earlier runs",
    },
    "--tokenizer": {
        "required": True,
        "help": "tokenizer file, absolute or in $TOKENIZER_DIR",
    },
    "--end-id": {
        "required": True,
        "type": int,
        "help": "token id that ends each document",
    },
    "--weights": {
        "required": True,
        "type": json.loads,
        "help": 'such as {"web": 3, "books": 1}',
    },
    "--shards": {"type": int, "default": queries.N_SHARDS},
    "--min-words": {"type": int, "default": MIN_WORDS},
    "--shingle-words": {"type": int, "default": MinHash.shingle_words},
    "--sequence-tokens": {"type": int, "default": queries.SEQUENCE_TOKENS},
}
COMMANDS = {
    "filter-quality": ("", "keep the documents that pass the quality rules"),
    "drop-copies": (
        "--index",
        "keep one document of each text that the index has not seen",
    ),
    "drop-near-copies": (
        "--shingle-words",
        "keep one document of each group of near copies",
    ),
    "cut-passages": (
        "--min-words",
        "cut out long passages that an earlier document has",
    ),
    "mix": (
        "--weights",
        "repeat and sample documents until the sources have these weights",
    ),
    "shard": ("--shards", "assign each document a shard and a slot"),
    "count-tokens": ("--tokenizer --cache", "count each document's tokens"),
    "pack": (
        "--tokenizer --end-id --sequence-tokens",
        "write packed sequences of token ids",
    ),
    "store-tokens": (
        "--tokenizer --end-id",
        "write token ids as ORC, in order of document id",
    ),
    "format-chats": ("", "render the conversations that no longer one continues"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gridtide.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (options, help_text) in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument("input", help="Parquet file or folder to read")
        subparser.add_argument("output", help="new folder to write")
        for option in options.split():
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = spark or build_session()
    df = spark.read.parquet(args.input)
    tokenizer = Tokenizer.load(spark, args.tokenizer) if "tokenizer" in args else None
    if args.command == "store-tokens":
        write_token_store(df, tokenizer, args.end_id, args.output)
    else:
        _transform(df, args, tokenizer).write.parquet(args.output)


def _transform(
    df: DataFrame, args: argparse.Namespace, tokenizer: Tokenizer
) -> DataFrame:
    match args.command:
        case "filter-quality":
            return quality.drop_low_quality(df)
        case "drop-copies":
            return drop_copies(df, DigestIndex.open(df.sparkSession, args.index))
        case "drop-near-copies":
            return drop_near_copies(df, MinHash(args.shingle_words))
        case "cut-passages":
            return remove_repeated_passages(df, args.min_words)
        case "mix":
            plan = mixing.plan_mix(df, mixing.named_weights(args.weights))
            return mixing.apply_mix(df, plan)
        case "shard":
            return assign_shards(df, args.shards)
        case "count-tokens":
            return count_tokens(df, tokenizer, args.cache)
        case "pack":
            pieces = packing.tokenize_and_split(
                df, tokenizer, args.end_id, args.sequence_tokens
            )
            return packing.assemble_sequences(
                packing.pack_pieces(pieces, args.sequence_tokens)
            )
        case _:
            return chat.format_conversations(df)


if __name__ == "__main__":
    main()
