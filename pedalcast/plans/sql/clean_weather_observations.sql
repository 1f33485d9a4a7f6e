SELECT station, hour, temp, rhum, wspd FROM observations
