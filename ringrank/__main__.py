"""Entry point for ``python -m ringrank`` and ``spark-submit ringrank/__main__.py``."""

from ringrank.cli import main

if __name__ == "__main__":
    main()
