"""Run one corpus report: ``python -m landfall.llm JOB DATA_DIR``."""

from landfall.cli import main
from landfall.llm import queries
from landfall.plans.catalog import discover_jobs

if __name__ == "__main__":
    main(offered=discover_jobs([queries]))
