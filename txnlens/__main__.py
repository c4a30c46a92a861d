"""Entry point for ``python -m txnlens`` and ``spark-submit``."""

from txnlens.cli import main

if __name__ == "__main__":
    main()
