"""Run one corpus job from the command line: `python -m rooftop.llm <job> <data_dir> [options]`."""

from rooftop.catalog import collect_jobs
from rooftop.cli import main
from rooftop.llm import jobs

if __name__ == "__main__":
    main(offered=collect_jobs(jobs))
