"""Tests for layerflow. ``TEST_DATA_DIR`` is the directory containing sf0.001, sf0.01 and sf0.1."""
