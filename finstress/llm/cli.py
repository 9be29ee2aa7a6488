"""One command for each operator: Parquet in, the operator's whole output in a new folder."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from finstress.llm import (
    block_search,
    html_text,
    language,
    line_dedup,
    mixing,
    neighbours,
    packing,
    quality,
)
from finstress.llm.minhash import Similarity
from finstress.llm.near_duplicates import drop_near_duplicates
from finstress.llm.token_files import write_token_files
from finstress.session import build_session


def extract(pages: DataFrame, options: Namespace) -> None:
    """Extract the main text from the html of every page."""
    html_text.extract_main_text(pages).drop("html").write.parquet(options.output)


def filter_quality(docs: DataFrame, options: Namespace) -> None:
    """Keep the documents that resemble the trusted ones."""
    model = quality.fit_quality_model(
        docs.sparkSession.read.parquet(options.trusted), docs, options.prior
    )
    quality.filter_by_quality(docs, model, options.min_score).write.parquet(
        options.output
    )


def tag_languages(docs: DataFrame, options: Namespace) -> None:
    """Add each document's language, learned from labelled documents."""
    model = language.fit_language_model(
        docs.sparkSession.read.parquet(options.labelled)
    )
    language.identify_languages(docs, model).write.parquet(options.output)


def dedup_lines(docs: DataFrame, options: Namespace) -> None:
    """Remove the lines that many documents share."""
    line_dedup.drop_repeated_lines(
        docs, options.min_documents, not options.drop_first
    ).write.parquet(options.output)


def dedup_documents(docs: DataFrame, options: Namespace) -> None:
    """Keep one document of each group of exact and near copies."""
    drop_near_duplicates(
        docs, Similarity(options.shingle_words, options.percent)
    ).write.parquet(options.output)


def mix(docs: DataFrame, options: Namespace) -> None:
    """Leave out or repeat whole documents to meet the weights of their sources."""
    weights = docs.sparkSession.read.parquet(options.weights)
    mixture = mixing.mix_sources(
        docs, weights, options.share, options.max_epochs, seed=options.seed
    )
    mixture.whole_documents(docs).write.parquet(options.output)


def tokenize(docs: DataFrame, options: Namespace) -> None:
    """Store the token ids of all documents in files that allow random access."""
    write_token_files(docs, options.output, options.tokenizer, options.end_id)


def pack(docs: DataFrame, options: Namespace) -> None:
    """Pack the token ids of all documents into training sequences."""
    pieces = packing.pack_documents(
        docs, options.tokenizer, options.end_id, options.capacity
    )
    packing.assemble_sequences(pieces).write.parquet(options.output)


def search(vectors: DataFrame, options: Namespace) -> None:
    """Find the embeddings with the largest inner product for each query."""
    queries = vectors.sparkSession.read.parquet(options.queries)
    if options.exact:
        found = block_search.search_top_k(
            block_search.build_block_index(vectors), queries, options.count
        )
    else:
        found = neighbours.find_nearest_neighbours(
            neighbours.build_graph_index(vectors), queries, options.count
        )
    found.write.parquet(options.output)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command, in the given session or a new one."""
    options = _build_parser().parse_args(arguments)
    options.job((spark or build_session()).read.parquet(options.input), options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m finstress.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(job: Callable[[DataFrame, Namespace], None]) -> Callable[..., object]:
        added = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        added.set_defaults(job=job)
        added.add_argument("input", help="Parquet file or folder")
        added.add_argument("output", help="folder that does not exist yet")
        return added.add_argument

    command(extract)

    option = command(filter_quality)
    option(
        "--trusted", required=True, help="table of good documents, with doc_id and text"
    )
    option(
        "--prior",
        type=float,
        help="share of good documents in the input; estimated if not given",
    )
    option("--min-score", type=float, default=quality.MIN_SCORE)

    option = command(tag_languages)
    option("--labelled", required=True, help="table with doc_id, text and lang")

    option = command(dedup_lines)
    option("--min-documents", type=int, default=10)
    option(
        "--drop-first",
        action="store_true",
        help="remove a repeated line where it first occurs too",
    )

    option = command(dedup_documents)
    option("--shingle-words", type=int, default=Similarity.shingle_words)
    option(
        "--percent",
        type=int,
        default=Similarity.percent,
        help="least similarity of two copies",
    )

    option = command(mix)
    option("--weights", required=True, help="table with source and weight")
    option(
        "--share",
        type=float,
        default=1.0,
        help="words in the mix for each word of the input",
    )
    option("--max-epochs", type=int, default=3)
    option("--seed", type=int, default=0)

    for job in (tokenize, pack):
        option = command(job)
        option("--tokenizer", required=True, help="JSON file of the tokenizers library")
        option("--end-id", type=int, required=True, help="id appended to each document")
        if job is pack:
            option(
                "--capacity", type=int, default=4096, help="most tokens in a sequence"
            )

    option = command(search)
    option("--queries", required=True, help="table with vec_id and embedding")
    option("--count", type=int, default=20, help="hits per query")
    option(
        "--exact",
        action="store_true",
        help="search quantised vectors exactly instead of walking a graph",
    )
    return parser
