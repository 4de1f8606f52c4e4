"""CLI entry point. Run with `python -m ardoise`, or pass this file to `spark-submit`."""

from ardoise.cli import main

if __name__ == "__main__":
    main()
