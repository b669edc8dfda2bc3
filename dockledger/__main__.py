"""Entry point for ``python -m dockledger`` and ``spark-submit``."""

from dockledger.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
