"""Entry point for ``python -m tardywing``."""

from tardywing.cli import main

if __name__ == "__main__":
    main()
