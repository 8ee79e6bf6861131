"""Entry point for ``python -m nightledger`` and for ``spark-submit``."""

from nightledger.cli import main

if __name__ == "__main__":
    main()
