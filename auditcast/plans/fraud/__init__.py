"""Jobs for transaction reports: cleaning, feature engineering, classification and evaluation."""
