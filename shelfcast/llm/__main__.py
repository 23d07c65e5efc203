"""Entry point for the corpus CLI: ``python -m shelfcast.llm``."""

from shelfcast.llm.cli import main

if __name__ == "__main__":
    main()
