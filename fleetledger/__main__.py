"""Run the CLI with ``python -m fleetledger`` or through ``spark-submit``."""

from fleetledger.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
