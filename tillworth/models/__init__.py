"""The BG/NBD purchase model and the Gamma-Gamma spend model: fitting, saving and forecasting."""
