"""Apply one text operator to a data folder and write the result as Parquet to a new folder."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from careledger.llm import queries
from careledger.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.chat_segments,
        queries.secret_spans,
        queries.packed_pieces,
        queries.packed_sequences,
        queries.balanced_shards,
        queries.near_copies,
        queries.exact_copies,
        queries.predicted_languages,
        queries.repeated_passages,
        queries.benchmark_overlap,
        queries.repeated_sentences,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="careledger.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--data", required=True, help="folder with each table as NAME.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder that does not exist yet"
    )
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
