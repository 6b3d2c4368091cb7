"""Entry point for ``spark-submit`` and ``python -m filingflow``."""

from filingflow.cli import main

if __name__ == "__main__":
    main()
