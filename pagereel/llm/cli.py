"""Command-line interface for the corpus operators. Each command reads a Parquet table and writes a new directory."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pagereel.cli.options import Option
from pagereel.llm import (
    bpe,
    language,
    lines,
    mixing,
    neighbours,
    simhash,
    substrings,
    token_files,
    top_k,
    urls,
)
from pagereel.llm.rows import read_with_min_partitions
from pagereel.session import build_session


def _dedup_passages(docs: DataFrame, args: Namespace) -> None:
    """Remove every passage that occurs more than once in the corpus."""
    substrings.remove_repeated_passages(docs, args.min_words).write.parquet(args.output)


def _dedup_lines(docs: DataFrame, args: Namespace) -> None:
    """Remove lines that are near-duplicates of an earlier line."""
    lines.remove_similar_lines(docs, args.threshold).write.parquet(args.output)


def _drop_duplicates(docs: DataFrame, args: Namespace) -> None:
    """Keep the first document of each group of near-duplicates."""
    simhash.drop_near_duplicates(
        docs, args.shingle_words, args.max_distance
    ).write.parquet(args.output)


def _identify_languages(docs: DataFrame, args: Namespace) -> None:
    """Add each document's predicted language and its probability."""
    model = language.train_language_model(
        read_with_min_partitions(docs.sparkSession, args.labelled)
    )
    language.identify_languages(docs, model).write.parquet(args.output)


def _classify_urls(pages: DataFrame, args: Namespace) -> None:
    """Classify each row's URL as allow or block."""
    model = urls.train_url_model(
        read_with_min_partitions(pages.sparkSession, args.labelled)
    )
    urls.judge_urls(pages, model, threshold=args.threshold).write.parquet(args.output)


def _mix(docs: DataFrame, args: Namespace) -> None:
    """Upsample or downsample documents to match the target source weights."""
    weights = {source: float(weight) for source, weight in args.weight}
    mixing.mix_sources(
        docs, weights, args.share, args.max_repeats, args.seed
    ).write.parquet(args.output)


def _encode(docs: DataFrame, args: Namespace) -> None:
    """Replace each text with its byte-level BPE token ids."""
    bpe.encode(docs, bpe.read_ranks(args.ranks)).write.parquet(args.output)


def _decode(encoded: DataFrame, args: Namespace) -> None:
    """Add a column with each row's token ids decoded to bytes."""
    bpe.decode(encoded, bpe.read_ranks(args.ranks)).write.parquet(args.output)


def _write_tokens(docs: DataFrame, args: Namespace) -> None:
    """Write the documents' token ids as seekable Zstandard files."""
    token_files.write_token_files(docs, args.output, args.tokenizer, args.end_id)


def _find_neighbours(vectors: DataFrame, args: Namespace) -> None:
    """Find each query's approximate nearest neighbours by inner product."""
    index = neighbours.build_index(vectors)
    queries = read_with_min_partitions(vectors.sparkSession, args.queries)
    neighbours.nearest_neighbours(
        index, queries, args.k, args.pruning_factor
    ).write.parquet(args.output)


def _find_top_k(vectors: DataFrame, args: Namespace) -> None:
    """Find each query's exact top-k inner products, on vectors quantized by rounding down to integers."""
    queries = top_k.quantize(
        read_with_min_partitions(vectors.sparkSession, args.queries), args.scale
    )
    top_k.top_k(top_k.quantize(vectors, args.scale), queries, args.k).write.parquet(
        args.output
    )


_PATHS = Option("input", "Parquet table to read"), Option(
    "output", "new folder to write"
)
_RANKS = Option("--ranks", "vocabulary as a .tiktoken file", required=True)
_SEARCH = (
    Option("--queries", "table of vec_id and embedding to search for", required=True),
    Option("-k", "results for each query", type=int, default=10),
)
COMMANDS = {
    "cut-passages": (
        _dedup_passages,
        Option("--min-words", "words in the shortest passage", type=int, default=35),
    ),
    "cut-lines": (
        _dedup_lines,
        Option(
            "--threshold",
            "least Jaccard similarity of a repeat",
            type=float,
            default=0.8,
        ),
    ),
    "drop-duplicates": (
        _drop_duplicates,
        Option("--shingle-words", "words in a shingle", type=int, default=4),
        Option(
            "--max-distance",
            "bits in which linked fingerprints may differ",
            type=int,
            default=4,
        ),
    ),
    "identify-languages": (
        _identify_languages,
        Option("--labelled", "table of text and lang", required=True),
    ),
    "judge-urls": (
        _classify_urls,
        Option("--labelled", "table of url and verdict", required=True),
        Option(
            "--threshold",
            "probability above which a URL is blocked",
            type=float,
            default=0.5,
        ),
    ),
    "mix": (
        _mix,
        Option(
            "--weight",
            "a source and its weight; others are left out",
            nargs=2,
            action="append",
            required=True,
        ),
        Option(
            "--share",
            "words in the mix, as a share of all words",
            type=float,
            default=1.0,
        ),
        Option(
            "--max-repeats",
            "how often a source may be repeated",
            type=float,
            default=3.0,
        ),
        Option("--seed", "another seed draws other documents", type=int, default=0),
    ),
    "encode": (_encode, _RANKS),
    "decode": (_decode, _RANKS),
    "write-tokens": (
        _write_tokens,
        Option("--tokenizer", "JSON file of the tokenizers library", required=True),
        Option("--end-id", "id that closes each document", type=int, default=0),
    ),
    "neighbours": (
        _find_neighbours,
        *_SEARCH,
        Option("--pruning-factor", "1 is exact", type=float, default=2.0),
    ),
    "top-k": (
        _find_top_k,
        *_SEARCH,
        Option("--scale", "factor applied before rounding", type=int, default=1024),
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m pagereel.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (run, *options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for option in (*_PATHS, *options):
            subparser.add_argument(option.name, **option.settings)
    args = parser.parse_args(argv)
    args.run(
        read_with_min_partitions(
            SparkSession.getActiveSession() or build_session("corpus"), args.input
        ),
        args,
    )
