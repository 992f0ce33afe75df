"""Command line: ``python -m tarmac <job> <input> <output>`` runs one of the file-based jobs.

Jobs: word_count, word_count_by_initial, word_count_by_initial_spaces, two_leg_avg_delay,
two_leg_avg_delay_lenient, monthly_carrier_delay, load_flight_table, monthly_carrier_delay_from_table
(whose input is the table written by load_flight_table).
"""

from __future__ import annotations

import sys

from tarmac.plans import files
from tarmac.session import build_session

JOBS = {
    "word_count": lambda s, i, o: files.word_count_files(s, i, o),
    "word_count_by_initial": lambda s, i, o: files.word_count_by_initial_files(s, i, o),
    "word_count_by_initial_spaces": lambda s, i, o: files.word_count_by_initial_files(s, i, o, blanks_only=True),
    "two_leg_avg_delay": lambda s, i, o: files.two_leg_avg_delay_files(s, i, o),
    "two_leg_avg_delay_lenient": lambda s, i, o: files.two_leg_avg_delay_files(s, i, o, lenient=True),
    "monthly_carrier_delay": lambda s, i, o: files.monthly_carrier_delay_files(s, i, o),
    "load_flight_table": lambda s, i, o: files.load_flight_table_files(s, i, o),
    "monthly_carrier_delay_from_table": lambda s, i, o: files.monthly_carrier_delay_from_table_path(s, i, o),
}


def main(argv: list[str]) -> int:
    if len(argv) != 3 or argv[0] not in JOBS:
        print(__doc__, file=sys.stderr)
        return 2
    spark = build_session(app_name=f"tarmac-{argv[0]}")
    JOBS[argv[0]](spark, argv[1], argv[2]).count()
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
