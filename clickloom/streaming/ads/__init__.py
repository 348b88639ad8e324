"""Jobs that process the ad-click stream."""
