"""Point-in-time daily stock characteristics, and the research built on them, with Apache Spark."""

from factorloom.config import Frame, PanelConfig
from factorloom.plans.flow import PanelFlow
from factorloom.sources.market_data import MarketData

__all__ = ["Frame", "MarketData", "PanelConfig", "PanelFlow"]
