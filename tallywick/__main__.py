"""Run a job from the command line: ``python -m tallywick --help``."""

from tallywick.cli import main

if __name__ == "__main__":
    main()
