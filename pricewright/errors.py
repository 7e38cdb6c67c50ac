"""Exceptions raised by pricewright jobs."""


class PricewrightError(Exception):
    """Base class for all input-related errors raised by the library."""


class InvalidInput(PricewrightError):
    """A source, column, value or setting is missing or invalid."""


class NotEnoughData(PricewrightError):
    """The input is valid, but too few rows remain for training or evaluation."""


class NotConverged(PricewrightError):
    """An iterative fit reached its iteration limit without converging."""
