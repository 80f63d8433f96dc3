"""Entry point for `python -m alertlake` and spark-submit."""

from alertlake.cli import main

if __name__ == "__main__":
    main()
