"""Run one of the training-data jobs on the tables in a folder."""

import argparse
from collections.abc import Sequence

from kinledger.llm import queries
from kinledger.session import build_session
from kinledger.sources.scratch import scratch_scope

JOBS = {
    job.__name__: job
    for job in (
        queries.formatted_chats,
        queries.near_duplicates,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.token_counts,
        queries.benchmark_contamination,
        queries.page_languages,
        queries.nearest_neighbours,
        queries.piece_digests,
        queries.document_shards,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and show its first rows or save the full result."""
    parser = argparse.ArgumentParser(prog="kinledger.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--data-dir", required=True, help="the folder of Parquet tables"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="a new folder for the result, as Parquet"
    )
    options = parser.parse_args(argv)
    spark = build_session(f"kinledger {options.job}")
    with scratch_scope(spark):
        result = JOBS[options.job](spark, options.data_dir)
        if options.save:
            result.write.parquet(options.save)
        else:
            result.show()


if __name__ == "__main__":
    main()
