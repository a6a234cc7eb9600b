"""Entry point for `python -m zonewatt` and for `spark-submit`."""

from zonewatt.cli import main

if __name__ == "__main__":
    main()
