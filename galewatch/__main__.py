"""CLI entry point. This file can also be passed to `spark-submit`."""

from galewatch.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
