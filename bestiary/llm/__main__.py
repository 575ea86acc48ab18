"""The command line for the corpus jobs: ``python -m bestiary.llm JOB FOLDER``."""

from bestiary.cli import main
from bestiary.jobs import discover_jobs

if __name__ == "__main__":
    main(jobs=discover_jobs("bestiary.llm.queries"))
