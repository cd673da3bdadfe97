"""CLI entry point. Run with `python -m remitlens`, or pass this file to spark-submit."""

from remitlens.cli import main

if __name__ == "__main__":
    main()
