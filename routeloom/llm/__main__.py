"""Apply one corpus operator, with its production settings, to a folder of Parquet tables."""

import sys
from collections.abc import Sequence

from routeloom.cli import build_command_parser, run_command
from routeloom.llm import queries

COMMANDS = (
    queries.language_predictions,
    queries.url_verdicts,
    queries.duplicate_classes,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.personal_data_spans,
    queries.source_mix,
    queries.balanced_shards,
    queries.packed_sequences,
    queries.nearest_neighbours,
)


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_command_parser(
        "python -m routeloom.llm",
        __doc__,
        {command.__name__: command for command in COMMANDS},
    )
    return run_command(parser, argv)


if __name__ == "__main__":
    sys.exit(main())
