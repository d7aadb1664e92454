"""Shelfline turns the two feeds of a game store's catalog into snapshots, warehouse tables and reports."""

__version__ = "0.2.0"
