"""Log-based threat detections for logins, network traffic, host behaviour and known indicators."""
