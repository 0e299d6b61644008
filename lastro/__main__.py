"""Entry point for the CLI."""

from lastro.cli import main

if __name__ == "__main__":
    main()
