"""Entry point for ``python -m layerflow``."""

from layerflow.cli import main

if __name__ == "__main__":
    main()
