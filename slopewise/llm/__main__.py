"""``python -m slopewise.llm JOB DATA_DIR`` runs one of the text jobs."""

import sys

from slopewise.cli import main
from slopewise.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))
