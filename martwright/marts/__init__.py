"""The data marts: seven dimension tables and the sales fact table."""
