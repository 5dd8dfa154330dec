"""Run one corpus job: `python -m cleanmart.llm <job> --data <folder> [options]`."""

from cleanmart.cli import discover_jobs, main
from cleanmart.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs([jobs]))
