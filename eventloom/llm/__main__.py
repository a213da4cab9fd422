"""Run one of the named corpus queries on a folder of Parquet tables, and write its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from eventloom.llm import queries

QUERIES = (
    queries.archived_pages,
    queries.page_texts,
    queries.document_languages,
    queries.rule_verdicts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.near_duplicates,
    queries.source_mix,
    queries.token_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Master, memory and other Spark settings come from ``spark-submit``."""
    parser = ArgumentParser(prog="eventloom.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="NAME")
    for query in QUERIES:
        command = commands.add_parser(
            query.__name__,
            help=query.__doc__.splitlines()[0],
            description=query.__doc__,
        )
        command.add_argument(
            "--data", required=True, help="the folder with documents, labels and pages"
        )
        command.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(
        SparkSession.builder.appName("eventloom").getOrCreate(), args.data
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
