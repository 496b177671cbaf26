"""Models for predicting object reads, forecasting read and storage growth, and grouping folders by behavior."""
