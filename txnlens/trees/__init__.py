"""Training, persistence, validation and scoring for decision trees and forests."""
