"""Run a corpus job from the command line: `python -m draftlake.llm JOB DATA_DIR`."""

from draftlake.cli import main
from draftlake.llm import jobs
from draftlake.llm.tables import SCHEMAS

if __name__ == "__main__":
    main(areas=[jobs], tables=SCHEMAS)
