"""Run a job: ``python -m linkrank --help``, or pass this file to ``spark-submit``."""

from linkrank.cli import main

if __name__ == "__main__":
    main()
