"""MLlib models trained on video statistics: engagement, categories, channel segments and topics."""
