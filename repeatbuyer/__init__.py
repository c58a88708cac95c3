"""Customer loyalty analytics over retail invoice lines, on Apache Spark."""

from repeatbuyer.settings import CampaignWindows, Settings

__all__ = ["CampaignWindows", "Settings"]
