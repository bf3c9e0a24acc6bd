"""Command-line interface: ``python -m loomstat.llm JOB ARGUMENTS``."""

from loomstat.catalog import get_module_jobs
from loomstat.cli import main
from loomstat.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
