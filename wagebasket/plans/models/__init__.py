"""Statistical models for forecasting and for checking the robustness of the study's results."""
