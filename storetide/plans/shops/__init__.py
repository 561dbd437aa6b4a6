"""Shop performance metrics: conversion, trends and occupancy."""
