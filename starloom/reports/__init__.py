"""Business reports. Unless documented otherwise, ``sales`` is a DataFrame of cleansed sales lines."""
